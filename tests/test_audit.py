from creditlens.plans import audit_jobs as aj
from tests.compare import assert_same

COLUMNS = "sk_id_prev long, sk_id_curr long, months_balance int, amt_balance double, name_contract_status string"


def test_audit_matches_sql(spark, sf001, odd):
    assert_same(aj.card_history_audit(spark, sf001), sf001, aj.CARD_HISTORY_AUDIT_SQL)
    assert_same(aj.card_history_audit(spark, odd), odd, aj.CARD_HISTORY_AUDIT_SQL)


def test_each_faulty_row_has_all_its_problems(spark):
    nan = float("nan")
    cards = spark.createDataFrame([
        (1, 10, -1, 5.0, "Active"),                                  # in order
        (2, 10, -1, 0.0, None), (2, 10, -1, -0.0, None),             # equal
        (3, 10, -2, nan, "Active"), (3, 10, -2, nan, "Active"), (3, 10, -2, 1.0, "Active"),
        (4, None, 0, 1.0, "Active"),
        (5, 99, -1, 1.0, "Active"), (5, 10, -2, 1.0, "Active"),
    ], COLUMNS)
    known = spark.createDataFrame([(10,), (11,)], "sk_id_curr long")
    faulty = aj.faulty_statements(cards, known)
    got = {(r["sk_id_prev"], r["months_balance"], str(r["amt_balance"])): (r["copies"], r["problems"])
           for r in faulty.collect()}
    assert got == {
        (2, -1, "0.0"): (2, ["repeated_row"]),
        (3, -2, "nan"): (2, ["repeated_row", "restated_month", "nan_value"]),
        (3, -2, "1.0"): (1, ["restated_month"]),
        (4, 0, "1.0"): (1, ["no_owner", "late_month"]),
        (5, -1, "1.0"): (1, ["unknown_owner", "several_owners"]),
        (5, -2, "1.0"): (1, ["several_owners"]),
    }
    counts = {r["problem"]: (r["rows"], r["cards"], r["applicants"]) for r in aj.count_problems(faulty).collect()}
    assert counts == {"no_owner": (1, 1, 0), "unknown_owner": (1, 1, 1), "several_owners": (2, 1, 2),
                      "repeated_row": (2, 2, 1), "restated_month": (3, 1, 1), "late_month": (1, 1, 0),
                      "nan_value": (2, 1, 1)}


def test_no_statements_no_problems(spark):
    empty = spark.createDataFrame([], COLUMNS)
    rows = aj.count_problems(aj.faulty_statements(empty, spark.createDataFrame([], "sk_id_curr long"))).collect()
    assert {tuple(r)[1:] for r in rows} == {(0, 0, 0)} and len(rows) == 7
