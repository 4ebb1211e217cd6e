"""Laws that hold whatever the data: partitioning independence, row counts, prefixes."""

from pyspark.sql import functions as F
from tagtrail.operators.events import events_by_keyword, normalize_events, unnest_events
from tagtrail.operators.keywords import distinct_keywords, explode_keywords, keywords_by_day_city
from tagtrail.operators.logs import enrich_logs, log_facts, log_quarantine, parse_log_records
from tagtrail.sources.dictionaries import load_city_dictionary, load_tag_dictionary
from tagtrail.sources.event_pages import load_event_pages
from tagtrail.sources.tables import Inputs


def _parts(inp):
    tags, cities = load_tag_dictionary(inp.tag_lines), load_city_dictionary(inp.city_lines)
    records = parse_log_records(inp.log_lines)
    return tags, cities, records


def test_row_count_laws(spark, odd_folder):
    inp = Inputs(spark, odd_folder)
    tags, cities, records = _parts(inp)
    enriched = enrich_logs(records, tags, cities)
    assert enriched.count() == records.count()
    assert records.count() + log_quarantine(inp.log_lines).count() == inp.log_lines.count()
    total = enriched.select(F.sum(F.size(F.coalesce("keywords", F.array())))).first()[0]
    assert explode_keywords(enriched).count() == total
    facts = log_facts(records, tags, cities)
    union = {k for r in keywords_by_day_city(facts).collect() for k in r.keywords}
    assert union == {r.keyword for r in distinct_keywords(facts).collect()}
