"""Property checks: capped views and merges do not depend on row order or chunking."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from compare import row_bag
from custodian.operators import governance as gov
from custodian.operators import ingest

AS_OF = datetime(2026, 12, 31, 12, tzinfo=timezone.utc)
AUDIT = ("event_id string, event_time timestamp, event_date date, "
         "user_identity struct<email:string>, action_name string, "
         "request_params map<string,string>, service_name string, source_ip_address string, "
         "response struct<status_code:int>")
SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

# Made-up audit events: few distinct times and users so that ties are common.
events = st.lists(st.tuples(st.integers(0, 5), st.sampled_from([None, "a@x", "b@x", "B@x"]),
                            st.sampled_from(["getTable", "getSchema", "login"]),
                            st.integers(0, 3)),
                  min_size=0, max_size=40)


def audit_rows(spark, spec):
    rows = []
    for i, (minute, email, action, copies) in enumerate(spec):
        t = AS_OF - timedelta(days=minute % 3, minutes=minute)
        row = (f"e{i}", t, t.date(), None if email is None else (email,), action,
               {"name": f"t{minute}"}, "unityCatalog", "10.0.0.1", (200,))
        rows.extend([row] * (copies + 1))
    return spark.createDataFrame(rows, AUDIT)


def expected_top(rows, limit):
    flat = [(r.event_time, r.event_date, r.user_identity.email if r.user_identity else None,
             r.action_name, r.request_params.get("name"), r.service_name, r.source_ip_address,
             r.response.status_code) for r in rows if r.action_name != "login"]

    def key(row):
        rest = tuple((v is not None, v) for v in row[1:])
        return (-row[0].timestamp(), rest)
    return sorted(flat, key=key)[:limit]


@SLOW
@given(spec=events, limit=st.integers(1, 12), parts=st.integers(1, 5))
def test_newest_rows_match_a_full_sort(spark, spec, limit, parts):
    df = audit_rows(spark, spec)
    got = gov.audit_trail(df.repartition(parts), AS_OF, limit=limit).collect()
    want = expected_top(df.collect(), limit)
    assert [tuple(r)[1:] for r in got] == [r[1:] for r in want]
    assert [r.event_time.timestamp() for r in got] == [w[0].timestamp() for w in want]


@SLOW
@given(spec=events, cut=st.integers(0, 40))
def test_merging_in_chunks_equals_one_merge(spark, tmp_path_factory, spec, cut):
    df = audit_rows(spark, spec)
    ids = sorted({r.event_id for r in df.select("event_id").collect()})
    first = set(ids[:cut])
    one = str(tmp_path_factory.mktemp("one"))
    two = str(tmp_path_factory.mktemp("two"))
    ingest.ingest_audit(spark, df, f"{one}/t", f"{one}/q")
    ingest.ingest_audit(spark, df.filter(df.event_id.isin(sorted(first)) if first else F.lit(False)),
                        f"{two}/t", f"{two}/q")
    ingest.ingest_audit(spark, df, f"{two}/t", f"{two}/q")
    ingest.ingest_audit(spark, df, f"{two}/t", f"{two}/q")
    if not ids:
        return
    a = ingest.read_ingested(spark, f"{one}/t", ingest.AUDIT_COLUMNS).collect()
    b = ingest.read_ingested(spark, f"{two}/t", ingest.AUDIT_COLUMNS).collect()
    assert row_bag(a) == row_bag(b)
    assert len(a) == len(ids)
