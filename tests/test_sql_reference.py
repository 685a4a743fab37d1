"""Every query with reference SQL returns the same rows as DuckDB on the tables with odd rows."""

import pytest

from quipu.plans import (accidents, billing_history, electricity, energy_market, road_hotspots, school_checks, schools, seismic,
                         unrest)
from tests.conftest import duckdb_over
from tests.helpers import rows_of, same_rows, sql_rows

CASES = [
    (accidents.clean_accidents, accidents.CLEAN_ACCIDENTS_SQL),
    (accidents.deaths_by_department_mode, accidents.DEATHS_BY_DEPARTMENT_MODE_SQL),
    (accidents.injuries_by_department_mode, accidents.INJURIES_BY_DEPARTMENT_MODE_SQL),
    (accidents.accidents_by_department_mode, accidents.ACCIDENTS_BY_DEPARTMENT_MODE_SQL),
    (accidents.modes_on_national_roads, accidents.MODES_ON_NATIONAL_ROADS_SQL),
    (accidents.death_range_by_department, accidents.DEATH_RANGE_BY_DEPARTMENT_SQL),
    (accidents.fatality_rate_by_department, accidents.FATALITY_RATE_BY_DEPARTMENT_SQL),
    (accidents.injuries_per_accident_by_mode, accidents.INJURIES_PER_ACCIDENT_BY_MODE_SQL),
    (accidents.severity_by_hour, accidents.SEVERITY_BY_HOUR_SQL),
    (accidents.accident_department_summary, accidents.ACCIDENT_DEPARTMENT_SUMMARY_SQL),
    (electricity.build_consumption_star, electricity.BILLING_FACT_SQL),
    (electricity.company_dimension, electricity.COMPANY_DIMENSION_SQL),
    (electricity.tariff_dimension, electricity.TARIFF_DIMENSION_SQL),
    (electricity.consumption_star_row_counts, electricity.CONSUMPTION_STAR_ROW_COUNTS_SQL),
    (electricity.consumption_by_group_use, electricity.CONSUMPTION_BY_GROUP_USE_SQL),
    (electricity.consumption_training_rows, electricity.CONSUMPTION_TRAINING_ROWS_SQL),
    (electricity.usage_class_count, electricity.USAGE_CLASS_COUNT_SQL),
    (electricity.usage_label_index, electricity.USAGE_LABEL_INDEX_SQL),
    (electricity.consumption_monthly_growth, electricity.CONSUMPTION_MONTHLY_GROWTH_SQL),
    (electricity.profile_billing_columns, electricity.PROFILE_BILLING_COLUMNS_SQL),
    (electricity.count_duplicate_billing_rows, electricity.COUNT_DUPLICATE_BILLING_ROWS_SQL),
    (schools.normalize_schools, schools.INSTITUTIONS_SQL),
    (schools.school_staff_table, schools.STAFF_SQL),
    (schools.school_table_row_counts, schools.SCHOOL_TABLE_ROW_COUNTS_SQL),
    (schools.rural_public_schools, schools.RURAL_PUBLIC_SCHOOLS_SQL),
    (schools.schools_sorted_by_location, schools.SCHOOLS_SORTED_BY_LOCATION_SQL),
    (schools.schools_by_level, schools.SCHOOLS_BY_LEVEL_SQL),
    (schools.staff_averages, schools.STAFF_AVERAGES_SQL),
    (schools.large_rural_schools, schools.LARGE_RURAL_SCHOOLS_SQL),
    (schools.gender_balance_by_school, schools.GENDER_BALANCE_BY_SCHOOL_SQL),
    (schools.schools_by_department, schools.SCHOOLS_BY_DEPARTMENT_SQL),
    (schools.schools_by_management_area, schools.SCHOOLS_BY_MANAGEMENT_AREA_SQL),
    (schools.describe_school_staff, schools.DESCRIBE_SCHOOL_STAFF_SQL),
    (schools.school_training_table, schools.SCHOOL_TRAINING_TABLE_SQL),
    (schools.school_label_indexes, schools.SCHOOL_LABEL_INDEXES_SQL),
    (schools.gender_balance_counts, schools.GENDER_BALANCE_COUNTS_SQL),
    (seismic.clean_seismic_events, seismic.CLEAN_SEISMIC_EVENTS_SQL),
    (seismic.profile_seismic_columns, seismic.PROFILE_SEISMIC_COLUMNS_SQL),
    (seismic.profile_clean_seismic_events, seismic.PROFILE_CLEAN_SEISMIC_EVENTS_SQL),
    (seismic.describe_seismic_measures, seismic.DESCRIBE_SEISMIC_MEASURES_SQL),
    (seismic.count_duplicate_seismic_rows, seismic.COUNT_DUPLICATE_SEISMIC_ROWS_SQL),
    (seismic.seismic_outlier_summary, seismic.SEISMIC_OUTLIER_SUMMARY_SQL),
    (seismic.mean_event_duration, seismic.MEAN_EVENT_DURATION_SQL),
    (seismic.median_event_duration, seismic.MEDIAN_EVENT_DURATION_SQL),
    (seismic.stddev_event_duration, seismic.STDDEV_EVENT_DURATION_SQL),
    (seismic.monthly_energy_totals, seismic.MONTHLY_ENERGY_TOTALS_SQL),
    (seismic.monthly_energy_growth_rank, seismic.MONTHLY_ENERGY_GROWTH_RANK_SQL),
    (seismic.energy_by_frequency_band, seismic.ENERGY_BY_FREQUENCY_BAND_SQL),
    (seismic.duration_by_type_month, seismic.DURATION_BY_TYPE_MONTH_SQL),
    (seismic.peak_duration_month_by_type, seismic.PEAK_DURATION_MONTH_BY_TYPE_SQL),
    (seismic.daily_energy_totals, seismic.DAILY_ENERGY_TOTALS_SQL),
    (seismic.energy_day_classes, seismic.ENERGY_DAY_CLASSES_SQL),
    (seismic.energy_day_class_by_day, seismic.ENERGY_DAY_CLASS_BY_DAY_SQL),
    (seismic.energy_ols_fit, seismic.ENERGY_OLS_FIT_SQL),
    (seismic.event_type_gaussian_profile, seismic.EVENT_TYPE_GAUSSIAN_PROFILE_SQL),
    (road_hotspots.road_accident_hotspots, road_hotspots.ROAD_ACCIDENT_HOTSPOTS_SQL),
    (energy_market.company_market_share, energy_market.COMPANY_MARKET_SHARE_SQL),
    (energy_market.billing_consumption_outliers, energy_market.BILLING_CONSUMPTION_OUTLIERS_SQL),
    (billing_history.billing_revisions, billing_history.BILLING_REVISIONS_SQL),
    (school_checks.validate_school_census, school_checks.VALIDATE_SCHOOL_CENSUS_SQL),
    (school_checks.teacher_retirement_outlook, school_checks.TEACHER_RETIREMENT_OUTLOOK_SQL),
    (unrest.seismic_energy_episodes, unrest.SEISMIC_ENERGY_EPISODES_SQL),
    (unrest.classify_event_types, unrest.CLASSIFY_EVENT_TYPES_SQL),
]


@pytest.fixture(scope="module")
def con(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, con, query, sql):
    got = rows_of(query(spark, odd_dir))
    want = sql_rows(con, sql)
    assert same_rows(got, want), (got[:3], want[:3])


def test_ordered_results_follow_their_order(spark, odd_dir):
    ranked = [r["rank"] for r in seismic.monthly_energy_growth_rank(spark, odd_dir).collect()]
    assert ranked == list(range(1, len(ranked) + 1))
    ranges = [r["departamento"] for r in accidents.death_range_by_department(spark, odd_dir).collect()]
    assert ranges[0] is None and ranges[1:] == sorted(ranges[1:])
    rates = [r["fatality_rate"] for r in accidents.fatality_rate_by_department(spark, odd_dir).collect()]
    assert rates == sorted(rates, reverse=True)
