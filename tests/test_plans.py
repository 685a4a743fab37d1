"""Physical plans: filters reach the scan, no Python in the hot path, top-k without a full sort."""

from quipu.plans import accidents, electricity, schools, seismic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_aggregations(spark, odd_dir):
    for df in (accidents.accident_department_summary(spark, odd_dir),
               seismic.energy_by_frequency_band(spark, odd_dir),
               electricity.consumption_by_group_use(spark, odd_dir),
               schools.large_rural_schools(spark, odd_dir)):
        text = plan(df)
        assert "EvalPython" not in text and "CartesianProduct" not in text


def test_filters_and_columns_reach_the_scan(spark, odd_dir):
    # The staff-side filter is pushed into the Parquet scan of the census.
    joined = plan(schools.large_rural_schools(spark, odd_dir))
    assert "GreaterThan(docentes_total,20)" in joined
    # The top-k is a per-partition top-k and merge, not a full sort.
    assert "TakeOrderedAndProject" in plan(schools.largest_schools_in_department(spark, odd_dir))
    # Only the three columns the summary uses are read.
    summary = plan(accidents.accident_department_summary(spark, odd_dir))
    assert "ReadSchema: struct<DEPARTAMENTO:string,FALLECIDOS:string,HERIDOS:string>" in summary


def test_small_tables_smoke(spark, small_dir):
    from tests.conftest import duckdb_over
    from tests.helpers import rows_of, same_rows, sql_rows
    con = duckdb_over(small_dir)
    for query, sql in ((electricity.consumption_by_group_use, electricity.CONSUMPTION_BY_GROUP_USE_SQL),
                       (seismic.monthly_energy_growth_rank, seismic.MONTHLY_ENERGY_GROWTH_RANK_SQL),
                       (accidents.accident_department_summary, accidents.ACCIDENT_DEPARTMENT_SUMMARY_SQL),
                       (schools.describe_school_staff, schools.DESCRIBE_SCHOOL_STAFF_SQL)):
        assert same_rows(rows_of(query(spark, small_dir)), sql_rows(con, sql)), query.__name__
