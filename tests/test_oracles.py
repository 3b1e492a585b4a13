"""Each job stated in SQL returns exactly what that SQL returns (DuckDB, sf0.01 and odd rows)."""

import os

import pytest

from indicus.plans import answers, embed, ingest, serving, warehouse
from tests.oracle import assert_same, duck

CASES = {
    "clean_observations": (warehouse.clean_observations, warehouse.CLEAN_OBSERVATIONS_SQL),
    "dedupe_observations": (warehouse.dedupe_observations, warehouse.DEDUPE_OBSERVATIONS_SQL),
    "dedupe_observations_by_source": (warehouse.dedupe_observations_by_source,
                                      warehouse.DEDUPE_OBSERVATIONS_BY_SOURCE_SQL),
    "dim_countries": (warehouse.dim_countries, warehouse.DIM_COUNTRIES_SQL),
    "dim_indicators": (warehouse.dim_indicators, warehouse.DIM_INDICATORS_SQL),
    "dim_dates": (warehouse.dim_dates, warehouse.DIM_DATES_SQL),
    "latest_values": (warehouse.latest_values, warehouse.LATEST_VALUES_SQL),
    "table_row_counts": (warehouse.table_row_counts, warehouse.TABLE_ROW_COUNTS_SQL),
    "timeseries": (serving.timeseries, serving.TIMESERIES_SQL),
    "get_country": (serving.get_country, serving.GET_COUNTRY_SQL),
    "get_indicator": (serving.get_indicator, serving.GET_INDICATOR_SQL),
    "list_countries": (serving.list_countries, serving.LIST_COUNTRIES_SQL),
    "list_indicators": (serving.list_indicators, serving.LIST_INDICATORS_SQL),
    "indicator_text": (embed.indicator_text, embed.INDICATOR_TEXT_SQL),
    "pending_embeddings": (embed.pending_embeddings, embed.PENDING_EMBEDDINGS_SQL),
    "assemble_replies": (answers.assemble_replies, answers.ASSEMBLE_REPLIES_SQL),
    "unpack_observation_pages": (ingest.unpack_observation_pages, ingest.UNPACK_OBSERVATION_PAGES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root, sql))
