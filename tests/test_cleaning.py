import math
from statistics import fmean

from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.operators.cleaning import (
    clean,
    column_means,
    deduplicate,
    drop_columns,
    impute_mean,
    infinite_to_null,
)
from tests.support import INF, NAN, assert_same_rows, get_query_plan, make_df

_VALUES = st.sampled_from([None, NAN, INF, -INF, 0.0, -0.0, 0.5, 1.0, -3.0])


def test_columns_are_dropped_by_exact_name(spark):
    df = make_df(spark, "`Flow ID` STRING, `Unnamed: 0` INT, Label STRING", [])
    assert drop_columns(df, ["Unnamed: 0", "flow id", "absent"]).columns == [
        "Flow ID",
        "Label",
    ]


def test_infinite_to_null_replaces_only_infinities(spark):
    records = [(INF, -INF, "Infinity"), (NAN, 1.5, None), (1e308, None, "")]
    df = make_df(spark, "d DOUBLE, f FLOAT, s STRING", records)
    result_df = infinite_to_null(df)
    assert result_df.dtypes == df.dtypes
    assert_same_rows(
        result_df, [(None, None, "Infinity"), (NAN, 1.5, None), (1e308, None, "")]
    )


def test_impute_mean_fills_null_and_non_finite_values_and_preserves_types(spark):
    df = make_df(
        spark,
        "f FLOAT, i INT",
        [(1.0, 1), (2.0, 3), (None, None), (NAN, None), (-INF, None)],
    )
    result_df = impute_mean(df)
    assert result_df.dtypes == df.dtypes
    assert_same_rows(result_df, [(1.0, 1), (2.0, 3)] + [(1.5, None)] * 3)


def test_column_without_finite_values_is_kept_as_all_null(spark):
    df = make_df(spark, "broken DOUBLE", [(INF,), (NAN,), (None,)])
    assert_same_rows(column_means(df), [("broken", None, 0, 3)])
    assert_same_rows(impute_mean(df), [(None,)] * 3)


def test_impute_mean_applies_only_to_selected_types(spark):
    df = make_df(
        spark, "d DOUBLE, f FLOAT, i BIGINT", [(2.0, 2.0, 2), (INF, INF, None)]
    )
    assert_same_rows(
        impute_mean(df, ["float", "bigint"]), [(2.0, 2.0, 2), (INF, 2.0, 2)]
    )


def test_table_without_float_columns_is_only_deduplicated(spark):
    df = make_df(spark, "i INT, s STRING", [(None, "a"), (None, "a"), (1, "a")])
    assert_same_rows(clean(df), [(None, "a"), (1, "a")])
    assert_same_rows(column_means(df), [])


def test_clean_handles_special_characters_in_column_names(spark):
    names = ["IAT Std.Dev", "Bytes/s", "back`tick", "it's"]
    df = make_df(
        spark,
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
        [(1.0, 2.0, 3.0, 4.0), (INF, None, NAN, -INF)],
    )
    silver_df = clean(df.toDF(*names))
    assert silver_df.columns == names
    assert_same_rows(silver_df, [(1.0, 2.0, 3.0, 4.0)])


def test_deduplicate_compares_rows_by_value(spark):
    distinct = [
        (0.0, "a"),
        (NAN, "a"),
        (None, "a"),
        (INF, "a"),
        (-INF, "a"),
        (None, "A"),
        (None, ""),
        (None, None),
    ]
    df = make_df(spark, "d DOUBLE, s STRING", [*distinct, *distinct, (-0.0, "a")])
    assert_same_rows(deduplicate(df), distinct)


def test_clean_on_wide_table_uses_one_shuffle_and_no_python_udfs(spark):
    schema = ", ".join(f"c{i} DOUBLE" for i in range(150))
    silver_df = clean(
        make_df(spark, schema, [[float(i) for i in range(150)], [INF] * 150])
    )
    plan = get_query_plan(silver_df)
    assert plan.count(") Exchange") == 1 and "Python" not in plan and "Join" not in plan
    assert_same_rows(silver_df, [map(float, range(150))])


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(records=st.lists(st.tuples(st.sampled_from([None, "a"]), _VALUES), max_size=12))
def test_clean_imputes_deduplicates_and_is_idempotent(spark, records):
    def is_finite(value):
        return value is not None and math.isfinite(value)

    finite_values = [value for _, value in records if is_finite(value)]
    mean = fmean(finite_values) if finite_values else None
    expected = {(key, value if is_finite(value) else mean) for key, value in records}
    silver_df = clean(make_df(spark, "key STRING, value DOUBLE", records))
    assert_same_rows(silver_df, expected)
    assert_same_rows(clean(silver_df), expected)
