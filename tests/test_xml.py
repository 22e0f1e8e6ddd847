"""One job document, made up for the test, as different software writes it."""

from datetime import datetime

from gridtally.plans import server
from gridtally.sources import messages

NAMESPACE = "http://eu-emi.eu/namespaces/2012/11/computerecord"
PLAIN = (f'<u:UsageRecords xmlns:u="{NAMESPACE}"><u:UsageRecord><u:LocalJobId>j&lt;1&gt;</u:LocalJobId><u:Site>S &amp; T</u:Site>'
         "<u:WallDuration>PT10S</u:WallDuration><u:CpuDuration>PT5S</u:CpuDuration><u:StartTime>2024-01-01T00:00:00Z</u:StartTime>"
         "<u:EndTime>2024-01-01T00:00:10Z</u:EndTime></u:UsageRecord></u:UsageRecords>")


def test_comments_sections_and_prefixes_make_no_difference(spark):
    bodies = [
        PLAIN,
        PLAIN.replace("u:", "").replace("xmlns:u", "xmlns"),
        PLAIN.replace("j&lt;1&gt;", "<![CDATA[j<1>]]>").replace("S &amp; T", "S<!-- <Site>no</Site> --> <![CDATA[& ]]>T"),
        '<?xml version="1.0"?>\n<!-- <a xmlns="x"> -->' + PLAIN.replace("<u:Site>", "<!-- <![CDATA[ --><u:Site><?x <Site>no</Site>?>"),
        PLAIN.replace("j&lt;1&gt;", "j&#60;1&#x3e;").replace("<u:UsageRecord>", "<!-- <u:UsageRecord></u:UsageRecord> --><u:UsageRecord>"),
    ]
    rows = [(f"m{i}", i, "s", body, datetime(2024, 2, 1)) for i, body in enumerate(bodies)]
    messages = spark.createDataFrame(rows, "msg_id string, seq bigint, signer string, body string, received_at timestamp_ntz")
    found = server.xml_usage(messages).collect()
    assert sorted(r.msg_id for r in found) == [f"m{i}" for i in range(len(bodies))]
    assert {(r.error, r.Site, r.record_id, r.used) for r in found} == {(None, "S & T", "j<1>", 5)}


def test_elements_of_a_record_are_read_once_before_its_columns_are_put_together(spark):
    inbox = spark.createDataFrame([], "msg_id string, seq bigint, signer string, body string, received_at timestamp_ntz")
    plan = messages.car_records(messages.route(inbox))._jdf.queryExecution().analyzed().toString()
    last = next(line for line in plan.splitlines() if "Generate inline" in line)
    assert "regexp_extract" not in last
