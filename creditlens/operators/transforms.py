"""Fitted preprocessing: median imputation, standardization, category fills,
one-hot and ordinal encoding, and the assembler that orders them into the
model's input vector.

Statistics are learnt from training rows only, with DataFrame aggregates; the
driver receives one number per column (medians, means, deviations).  The encoders
``one_hot`` and ``ordinal`` join a table of levels; a fitted model holds its levels
itself and is applied as a single projection of built-in expressions.

``FeatureAssembler`` is a ``pyspark.ml`` Estimator whose fitted model saves and
loads with the rest of a ``Pipeline``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import clean_double
from creditlens.functions.prefix import running_totals
from creditlens.session import ensure_checkpoint_dir

MISSING = "missing"
FLAG_UNKNOWN = "UNK"


# ------------------------------------------------------------------ medians

def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values (mean of the two middle
    values when the count is even); ``None`` for a column with no value.

    Spark's exact ``median`` gathers a column's values in one task.  Here the
    distinct values are counted and the counts summed up in value order, spread
    over tasks; the values whose sums cross the middle are the median.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), clean_double(F.col(c).cast("double")).alias("v")) for c in cols]))
    counts = df.select(pairs.alias("p")).where("p.v IS NOT NULL").groupBy("p.c", "p.v").agg(F.count("*").alias("n"))
    totals = running_totals(counts, ["c"], "v", ["n"], descending=False)
    middle = totals.where("2 * cum_n >= total_n AND 2 * (cum_n - n) <= total_n")
    found = {r["c"]: r["median"] for r in middle.groupBy("c").agg(
        ((F.min("v") + F.max("v")) / 2).alias("median")).collect()}
    return {c: found.get(c) for c in cols}


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """Approximate medians in one pass; rank error at most 1/accuracy of the count.

    The value returned is one of the column's values.
    """
    cols = list(cols)
    row = df.agg(*[F.percentile_approx(clean_double(F.col(c).cast("double")), 0.5, accuracy).alias(c)
                   for c in cols]).first().asDict()
    return {c: row[c] for c in cols}


def impute(df: DataFrame, fills: dict[str, float | None], keep: Sequence[str] = ()) -> DataFrame:
    """Replace NULL (and NaN) with the column's fill value; other values unchanged."""
    out = [F.col(k) for k in keep]
    for c, v in fills.items():
        x = clean_double(F.col(c).cast("double"))
        out.append((x if v is None else F.coalesce(x, F.lit(float(v)))).alias(c))
    return df.select(*out)


def scaling(df: DataFrame, fills: dict[str, float | None]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each imputed column (deviation 0 -> 1)."""
    imputed = {c: F.coalesce(clean_double(F.col(c).cast("double")), F.lit(v)) if v is not None
               else clean_double(F.col(c).cast("double")) for c, v in fills.items()}
    aggs = []
    for c, x in imputed.items():
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd")]
    row = df.agg(*aggs).first().asDict()
    out = {}
    for c in fills:
        mean, sd = row[f"{c}__mean"], row[f"{c}__sd"]
        out[c] = (mean, 1.0 if sd is None or sd == 0 or math.isnan(sd) else sd)
    return out


# ------------------------------------------------------------------ categories

def filled_category(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(MISSING))


def filled_flag(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(FLAG_UNKNOWN))


def ordinal_value(c: str) -> Column:
    return F.coalesce(clean_double(F.col(c).cast("double")), F.lit(0.0))


def _distinct_levels(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("col"), x.alias("level")) for c, x in values.items()]))
    return df.select(pairs.alias("p")).select("p.col", "p.level").distinct()


def category_positions(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col, level, position)``: each column's distinct filled values, numbered from 0
    by Unicode code point.

    One task numbers one column's levels; every encoded row holds as many slots.
    """
    order = Window.partitionBy("col").orderBy("level")
    levels = _distinct_levels(df, {c: filled_category(c) for c in cols})
    return levels.withColumn("position", F.row_number().over(order) - 1)


def ordinal_positions(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col, level, position)``: each column's distinct values (NULL filled with 0),
    numbered from 0 in ascending numeric order."""
    levels = _distinct_levels(df, {c: ordinal_value(c) for c in cols}).withColumn("one", F.lit(1))
    return (running_totals(levels, ["col"], "level", ["one"], descending=False)
            .select("col", "level", (F.col("cum_one") - 1).alias("position")))


def _with_positions(df: DataFrame, positions: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Adds ``_position_<column>`` for each column, NULL where its value is no level."""
    for c, x in values.items():
        table = positions.where(F.col("col") == c).select(
            F.col("level").alias("_level"), F.col("position").alias(f"_position_{c}"))
        df = df.join(table, x == F.col("_level"), "left").drop("_level")
    return df


def one_hot(df: DataFrame, train: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` and ``encoded``: one block of 0s and a 1 per column, with a slot for each
    level of ``train``; a value that is no level gives 0s only."""
    ensure_checkpoint_dir(df.sparkSession)
    positions = category_positions(train, cols).checkpoint()
    widths = {r["col"]: r["count"] for r in positions.groupBy("col").count().collect()}
    placed = _with_positions(df, positions, {c: filled_category(c) for c in cols})

    def block(c: str) -> Column:
        here = F.coalesce(F.col(f"_position_{c}"), F.lit(-1))
        return F.transform(F.sequence(F.lit(0), F.lit(widths[c] - 1)),
                           lambda slot: F.when(slot == here, F.lit(1.0)).otherwise(F.lit(0.0)))

    blocks = [block(c) for c in cols if c in widths]
    encoded = F.concat(*blocks) if blocks else F.array().cast("array<double>")
    return placed.select(*keep, encoded.alias("encoded"))


def ordinal(df: DataFrame, train: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` and ``<column>_code``: the filled value's position among the levels of
    ``train``, -1 where it is none."""
    ensure_checkpoint_dir(df.sparkSession)
    positions = ordinal_positions(train, cols).checkpoint()
    placed = _with_positions(df, positions, {c: ordinal_value(c) for c in cols})
    return placed.select(*keep, *[F.coalesce(F.col(f"_position_{c}").cast("double"), F.lit(-1.0)).alias(f"{c}_code")
                                  for c in cols])


def _model_levels(positions: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """The levels of each column in order, as text, as a fitted model keeps them.

    They are part of the model, like its trees: a saved model holds them all.
    """
    levels: dict[str, list[str]] = {c: [] for c in cols}
    rows = positions.orderBy("col", "position").select("col", F.col("level").cast("string").alias("level"))
    for r in rows.toLocalIterator():
        levels[r["col"]].append(r["level"])
    return levels


def category_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct filled values of each column, sorted by Unicode code point."""
    return _model_levels(category_positions(df, cols), cols) if cols else {}


def ordinal_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct values (NULL filled with 0) of each column in ascending numeric order."""
    return _model_levels(ordinal_positions(df, cols), cols) if cols else {}


def _with_level_numbers(df: DataFrame, texts: dict[str, Column], levels: dict[str, list[str]]) -> DataFrame:
    """``df`` with each column of ``texts`` as its place among its levels, the number of
    levels where it is none.  A hash table per column does the lookup, so the plan's size
    doesn't depend on the number of levels."""
    if not texts:
        return df
    indexer = StringIndexerModel.from_arrays_of_labels(
        [levels[c] for c in texts], inputCols=[f"{c}_text" for c in texts], outputCols=list(texts),
        handleInvalid="keep")
    return indexer.transform(df.withColumns({f"{c}_text": x for c, x in texts.items()})).drop(
        *[f"{c}_text" for c in texts])


def flag_value(c: str) -> Column:
    """A flag as a number, -1 when missing or 'UNK'; any other text raises.

    Text flags such as 'Y' and 'N' belong among the categorical columns.
    """
    text = F.col(c).cast("string")
    number = text.try_cast("double")
    problem = F.concat(F.lit(f"flag column {c} holds text: "), text)
    return (F.when(text.isNull() | (text == FLAG_UNKNOWN), F.lit(-1.0))
            .when(number.isNotNull(), number).otherwise(F.raise_error(problem).cast("double")))


# ------------------------------------------------------------------ estimator

class _AssemblerParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric feature columns",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "one-hot encoded columns",
                            typeConverter=TypeConverters.toListString)
    ordinalCols = Param(Params._dummy(), "ordinalCols", "ordinal encoded columns",
                        typeConverter=TypeConverters.toListString)
    flagCols = Param(Params._dummy(), "flagCols", "flag columns passed through",
                     typeConverter=TypeConverters.toListString)
    exactMedian = Param(Params._dummy(), "exactMedian", "exact (true) or approximate medians",
                        typeConverter=TypeConverters.toBoolean)
    outputCol = Param(Params._dummy(), "outputCol", "array<double> output column",
                      typeConverter=TypeConverters.toString)
    vectorCol = Param(Params._dummy(), "vectorCol", "ML vector output column",
                      typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], ordinalCols=[], flagCols=[],
                         exactMedian=True, outputCol="features", vectorCol="vector")


class FeatureAssembler(Estimator, _AssemblerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns imputation, scaling and encodings from training rows.

    The model's vector is: scaled numerics, one-hot blocks, ordinal codes, flags.
    """

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, ordinalCols=None, flagCols=None,
                 exactMedian=True, outputCol="features", vectorCol="vector"):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "FeatureAssemblerModel":
        numeric = self.getOrDefault(self.numericCols)
        medians = (exact_medians if self.getOrDefault(self.exactMedian) else approx_medians)(
            dataset, numeric) if numeric else {}
        scales = scaling(dataset, medians) if numeric else {}
        stats = {
            "medians": medians,
            "scales": {c: list(v) for c, v in scales.items()},
            "levels": category_levels(dataset, self.getOrDefault(self.categoricalCols)),
            "ordinal": ordinal_levels(dataset, self.getOrDefault(self.ordinalCols)),
        }
        model = FeatureAssemblerModel(stats=json.dumps(stats))
        return self._copyValues(model)


class FeatureAssemblerModel(Model, _AssemblerParams, DefaultParamsReadable, DefaultParamsWritable):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON",
                  typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, stats=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))

    def _encoded(self, s: dict) -> tuple[dict[str, str], dict[str, str]]:
        """The one-hot and the ordinal columns that have levels, by temporary name."""
        one_hot = {f"_one_hot_{i}": c for i, c in enumerate(self.getOrDefault(self.categoricalCols)) if s["levels"][c]}
        ordinal = {f"_ordinal_{i}": c for i, c in enumerate(self.getOrDefault(self.ordinalCols)) if s["ordinal"][c]}
        return one_hot, ordinal

    def slots(self) -> list[tuple[str, str]]:
        """(source feature, slot name) for every vector slot, in order."""
        get, levels = self.getOrDefault, self.fitted()["levels"]
        return [*((c, c) for c in get(self.numericCols)),
                *((c, f"{c}={level}") for c in get(self.categoricalCols) for level in levels[c]),
                *((c, c) for c in [*get(self.ordinalCols), *get(self.flagCols)])]

    def slot_names(self) -> list[str]:
        return [name for _, name in self.slots()]

    def slot_sources(self) -> list[str]:
        return [source for source, _ in self.slots()]

    def _scaled(self, s: dict, c: str) -> Column:
        median, (mean, sd) = s["medians"].get(c), s["scales"][c]
        if median is None:
            return F.lit(0.0)  # no training value: the column carries no information
        return (F.coalesce(clean_double(F.col(c).cast("double")), F.lit(float(median))) - F.lit(mean)) / F.lit(sd)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Adds the model's vector, sparse where that is smaller, and the same as an array,
        which is only made if it is used."""
        get, s = self.getOrDefault, self.fitted()
        one_hot, ordinal = self._encoded(s)
        texts = {name: filled_category(c) for name, c in one_hot.items()}
        # Adding 0 makes one zero of both.
        texts |= {name: (ordinal_value(c) + F.lit(0.0)).cast("string") for name, c in ordinal.items()}
        levels = {name: s["levels"][c] for name, c in one_hot.items()}
        levels |= {name: s["ordinal"][c] for name, c in ordinal.items()}
        numbers = {f"_scaled_{i}": self._scaled(s, c) for i, c in enumerate(get(self.numericCols))}
        flags = {f"_flag_{i}": flag_value(c) for i, c in enumerate(get(self.flagCols))}
        df = _with_level_numbers(dataset, texts, levels)
        blocks = [f"{name}_block" for name in one_hot]
        if one_hot:
            for name in one_hot:
                # The encoder needs the number of levels, not their names, which can be empty.
                df = df.withMetadata(name, {"ml_attr": {"type": "nominal", "num_vals": len(levels[name]) + 1}})
            # The last number stands for values that are no level and gets no slot.
            df = OneHotEncoder(inputCols=list(one_hot), outputCols=blocks, dropLast=True).fit(df).transform(df)
        codes = {f"_code_{i}": F.lit(-1.0) for i in range(len(get(self.ordinalCols)))}
        codes |= {name.replace("ordinal", "code"): F.when(F.col(name) < len(levels[name]), F.col(name)).otherwise(-1.0)
                  for name in ordinal}
        added = {**numbers, **codes, **flags}
        df = df.withColumns(added) if added else df
        inputs = [*numbers, *blocks, *codes, *flags]
        vector, array = get(self.vectorCol), get(self.outputCol)
        if inputs:
            df = VectorAssembler(inputCols=inputs, outputCol=vector, handleInvalid="keep").transform(df)
        else:
            df = df.withColumn(vector, array_to_vector(F.array().cast("array<double>")))
        # Without the slots' descriptions trees split all of them by threshold.
        return (df.withMetadata(vector, {}).drop(*texts, *inputs)
                .withColumn(array, vector_to_array(vector)).select(*dataset.columns, array, vector))
