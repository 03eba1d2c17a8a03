"""Declared schemas and the default feature configuration.

Column names are lower case.  Scoring requests use the upper-case payload keys
of the serving endpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

KEY = "sk_id_curr"
LABEL = "target"

# Application columns in table order, with their types.
APPLICATION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("sk_id_curr", T.LongType()), ("target", T.IntegerType()),
    ("name_contract_type", T.StringType()), ("code_gender", T.StringType()),
    ("flag_own_car", T.StringType()), ("flag_own_realty", T.StringType()),
    ("cnt_children", T.LongType()), ("amt_income_total", T.DoubleType()),
    ("amt_credit", T.DoubleType()), ("amt_annuity", T.DoubleType()),
    ("amt_goods_price", T.DoubleType()), ("name_type_suite", T.StringType()),
    ("name_income_type", T.StringType()), ("name_education_type", T.StringType()),
    ("name_family_status", T.StringType()), ("days_birth", T.LongType()),
    ("days_employed", T.LongType()), ("occupation_type", T.StringType()),
    ("cnt_fam_members", T.DoubleType()), ("organization_type", T.StringType()),
    ("ext_source_1", T.DoubleType()), ("ext_source_2", T.DoubleType()),
    ("ext_source_3", T.DoubleType()), ("obs_30_cnt_social_circle", T.DoubleType()),
    ("def_30_cnt_social_circle", T.DoubleType()), ("obs_60_cnt_social_circle", T.DoubleType()),
    ("def_60_cnt_social_circle", T.DoubleType()), ("amt_req_credit_bureau_year", T.DoubleType()),
    ("flag_mobil", T.IntegerType()), ("flag_emp_phone", T.IntegerType()),
    ("flag_work_phone", T.IntegerType()), ("flag_cont_mobile", T.IntegerType()),
    ("flag_phone", T.IntegerType()), ("flag_email", T.IntegerType()),
    ("reg_region_not_live_region", T.IntegerType()), ("reg_region_not_work_region", T.IntegerType()),
    ("live_region_not_work_region", T.IntegerType()), ("reg_city_not_live_city", T.IntegerType()),
    ("reg_city_not_work_city", T.IntegerType()), ("live_city_not_work_city", T.IntegerType()),
]

# Application columns the feature table reads.
APPLICATION_FEATURE_INPUTS = [
    "amt_annuity", "amt_income_total", "amt_credit", "amt_goods_price",
    "ext_source_1", "ext_source_2", "ext_source_3", "occupation_type",
    "days_employed", "cnt_fam_members", "obs_30_cnt_social_circle",
    "def_30_cnt_social_circle", "obs_60_cnt_social_circle",
    "def_60_cnt_social_circle", "amt_req_credit_bureau_year",
]

CARD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("sk_id_prev", T.LongType()), ("sk_id_curr", T.LongType()),
    ("months_balance", T.IntegerType()), ("amt_balance", T.DoubleType()),
    ("amt_credit_limit_actual", T.DoubleType()), ("amt_drawings_atm_current", T.DoubleType()),
    ("amt_drawings_current", T.DoubleType()), ("amt_drawings_pos_current", T.DoubleType()),
    ("amt_inst_min_regularity", T.DoubleType()), ("amt_payment_current", T.DoubleType()),
    ("amt_payment_total_current", T.DoubleType()), ("amt_receivable_principal", T.DoubleType()),
    ("amt_total_receivable", T.DoubleType()), ("cnt_drawings_atm_current", T.DoubleType()),
    ("cnt_drawings_current", T.LongType()), ("cnt_instalment_mature_cum", T.DoubleType()),
    ("name_contract_status", T.StringType()), ("sk_dpd", T.LongType()),
    ("sk_dpd_def", T.LongType()),
]

CARD_REQUIRED = [
    "sk_id_curr", "months_balance", "amt_balance", "amt_credit_limit_actual",
    "cnt_instalment_mature_cum", "sk_dpd", "amt_payment_total_current",
    "amt_inst_min_regularity", "amt_receivable_principal",
]

# The seven numeric model inputs of the shipped configuration, in order.
NUMERIC_INPUTS = [
    "amt_annuity", "amt_income_total", "amt_credit", "amt_goods_price",
    "ext_source_1", "ext_source_2", "ext_source_3",
]

# Payload keys of a scoring request, in the order the endpoint lists them.
REQUEST_KEYS = [
    "AMT_ANNUITY", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_GOODS_PRICE",
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
]

SERVING_THRESHOLD = 0.42


@dataclass(frozen=True)
class FeatureSpec:
    """Which feature-table columns feed the model, by role.

    Roles are assembled in the order numeric, categorical, ordinal, flag; an
    empty role adds nothing and columns in no role are dropped.
    """

    numeric: tuple[str, ...] = tuple(NUMERIC_INPUTS)
    categorical: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    flag: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    def role_of(self, feature: str) -> str:
        """The first role listing ``feature``, else ``unknown``."""
        name = feature.lower()
        for role in ("numeric", "categorical", "ordinal", "flag"):
            if name in (c.lower() for c in getattr(self, role)):
                return role
        return "unknown"

    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical, *self.ordinal, *self.flag]


DEFAULT_FEATURES = FeatureSpec()
