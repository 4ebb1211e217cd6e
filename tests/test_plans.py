"""The physical plans stay inside the JVM and take the intended shape."""

from tagtrail import jobs
from tagtrail.operators import logs
from tagtrail.sources import dictionaries
from tagtrail.sources.tables import Inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_or_cartesian_products(spark, small_folder):
    for job in [jobs.keyword_event_report, jobs.keywords_by_day_city, jobs.enrich_logs, jobs.top_words,
                jobs.keyword_cooccurrence, jobs.search_events, jobs.file_ingest_audit]:
        plan = _plan(job(spark, small_folder))
        for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert bad not in plan, (job.__name__, bad)


def test_top_words_uses_a_window_group_limit(spark, small_folder):
    df = jobs.top_words_per_keyword(spark, small_folder)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_log_parse_splits_each_line_once(spark, small_folder):
    df = logs.parse_log_records(Inputs(spark, small_folder).log_lines)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(regexp_replace(") == 1


def test_scans_prune_columns(spark, small_folder):
    inp = Inputs(spark, small_folder)
    log_scan = _plan(logs.parse_log_records(inp.log_lines).select("tag_id"))
    assert "ReadSchema: struct<line:string>" in log_scan or "struct<line:string>" in log_scan
    cities = dictionaries.load_city_dictionary(inp.city_lines)
    city_plan = _plan(logs.lookup_city(logs.parse_log_records(inp.log_lines), cities))
    assert "BroadcastHashJoin" in city_plan
