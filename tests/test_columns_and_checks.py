import pytest
from pyspark.sql.types import StructType

from tallyhouse.operators import checks, columns
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.operators.rejects import accepted
from tallyhouse.plans import datasets
from tallyhouse.sources.tables import Inputs
from tests.helpers import assert_rows, frame

NAN = float("nan")


def test_missing_to_null_replaces_only_exact_markers(spark):
    df = frame(
        spark,
        "`a b` string, n double",
        [("", NAN), ("NaN", 0.0), ("NA", None), (" ", 1.0)],
    )
    expected = [(None, None), (None, 0.0), ("NA", None), (" ", 1.0)]
    assert_rows(columns.missing_to_null(df), expected)


def test_conform_to_schema_by_name_and_by_position(spark):
    df = frame(spark, "B string, extra string", [("2", "7")])
    schema = StructType.fromDDL("a int, b bigint")
    assert_rows(columns.conform_to_schema(df, schema), [(None, 2)])
    assert_rows(columns.conform_to_schema(df, schema, by_position=True), [(2, 7)])
    with pytest.raises(ValueError, match="expected 2 columns"):
        columns.conform_to_schema(df.drop("extra"), schema, by_position=True)


@pytest.mark.parametrize("gone", ["approxdate", "compclaim"])
def test_incident_load_fails_if_a_column_to_drop_is_missing(
    spark, small_data_dir, gone
):
    with pytest.raises(ValueError, match="columns to drop"):
        datasets.checked_incidents(
            Inputs(spark, small_data_dir)["incidents"].drop(gone)
        )


def test_incident_steps_run_in_order(spark, small_data_dir):
    steps = [
        *datasets.INCIDENT_STEPS,
        lambda df: df.withColumnRenamed("eventdate", "day"),
    ]
    loaded_df = accepted(
        datasets.checked_incidents(Inputs(spark, small_data_dir)["incidents"], steps)
    )
    assert loaded_df.columns[-1] == "day"


def test_max_length_counts_code_points_and_allows_null(spark):
    df = frame(spark, "code string", [("𝒜𝒷",), ("ab ",), ("",), (None,)])
    rules = [checks.NotNull("code"), checks.MaxLength("code", 2)]
    expected = [("code", "not_null", 4, 1), ("code", "max_length", 4, 1)]
    assert_rows(checks.count_rule_violations(df, rules), expected)
    with pytest.raises(checks.ConstraintViolation, match="max_length on code"):
        checks.require_rules(df, rules)


def test_find_key_violations_reports_duplicate_and_null_keys(spark):
    df = frame(spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (None, 2)])
    expected = [(1, 1, 2, True, False), (None, 2, 1, False, True)]
    assert_rows(checks.find_key_violations(df, ["a", "b"]), expected)


def test_profile_distinguishes_nulls_missing_markers_and_values(spark):
    rows = [("a", 0.0), ("A ", -0.0), ("NaN", NAN), ("", None), (None, 1.0)]
    df = frame(spark, "text string, number double", rows)
    assert_rows(
        profile_columns(df), [("text", 5, 1, 2, 2, 3), ("number", 5, 1, 1, 2, None)]
    )
    empty_profile = [("text", 0, 0, 0, 0, None), ("number", 0, 0, 0, 0, None)]
    assert_rows(profile_columns(df.limit(0)), empty_profile)
