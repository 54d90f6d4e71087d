"""Physical plans: scans pruned and filtered, lookups broadcast, no Python in the hot path."""

import pytest

from feedpulse.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_languages_sliding", "top_users_sliding",
                                  "top_languages_raw_lookup", "posts_with_language"])
def test_lookup_is_broadcast(spark, sf_dir, name):
    plan = _plan(getattr(catalog, name)(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["top_languages_sliding", "top_users_tumbling", "volume_sliding",
                                  "post_preview", "hashtag_totals", "status_ingest_plan",
                                  "page_text", "top_hashtags_all_languages"])
def test_no_python_evaluation(spark, sf_dir, name):
    if name == "status_ingest_plan":
        from feedpulse.operators.ingest import convert_statuses
        from feedpulse.sources.tables import read_status_lines
        df = convert_statuses(read_status_lines(spark, sf_dir, ["line"]))
    else:
        df = getattr(catalog, name)(spark, sf_dir)
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = catalog.top_users_sliding(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_name:string,lang:string,ts_ms:bigint>" in plan \
        or "struct<ts_ms:bigint,lang:string,user_name:string>" in plan
    assert "EqualTo(lang,en)" in plan


def test_top_k_cut_before_shuffle(spark, sf_dir):
    plan = _plan(catalog.top_languages_sliding(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_status_parsed_once(spark, sf_dir):
    from feedpulse.operators.ingest import convert_statuses
    from feedpulse.sources.tables import read_status_lines
    df = convert_statuses(read_status_lines(spark, sf_dir, ["line"]))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1


def test_posts_summarised_once_for_approximate_ranking(spark, sf_dir):
    df = catalog.approx_top_hashtags(spark, sf_dir)
    df.collect()
    assert "ReusedExchange" in _plan(df).split("Initial Plan")[0]


@pytest.mark.parametrize("name", ["volume_tumbling", "volume_sliding"])
def test_posts_scanned_once_for_volume(spark, sf_dir, name):
    df = getattr(catalog, name)(spark, sf_dir)
    df.collect()
    assert _plan(df).split("Initial Plan")[0].count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["hashtag_ranking_full", "user_counts_sliding"])
def test_full_rankings_sort_by_ranges(spark, sf_dir, name):
    assert "Window [" not in _plan(getattr(catalog, name)(spark, sf_dir))
