"""JSON references of tickets and pay-outs; the documents are made up for the tests, some broken on purpose."""

import pytest

from paylens.functions import json
from paylens.operators.tickets import parsed_tickets
from paylens.plans.data_quality import invalid_ticket_info_rows

# document: order id, order text, decline flag, valid, problem
TICKETS = {
    '{"orderID":5}': (5, "5", False, True, None),
    ' {"orderID": " 5 ", "appealDeclineReasonID": 2} ': (5, " 5 ", True, True, None),
    '{"note":1,"orderID":4,"note":2,"appealDeclineReasonID":null}': (4, "4", False, True, None),
    '{"orderID":4,"orderID":6}': (6, "6", False, True, None),
    '{"orderID":123.0}': (None, "123.0", False, True, "not_integer"),
    '{"orderID":3.50}': (None, "3.50", False, True, "not_integer"),
    '{"orderID":0}': (None, "0", False, True, "zero"),
    '{"orderID":null}': (None, None, False, True, "null"),
    '{"order":5}': (None, None, False, True, "missing"),
    "[5]": (None, None, False, True, "missing"),
    '{"orderID":5} x': (None, None, False, False, "not_json"),
    '{"orderID":5}}': (None, None, False, False, "not_json"),
    '{"orderID":5},{"orderID":6}': (None, None, False, False, "not_json"),
    '{"orderID":5': (None, None, False, False, "not_json"),
    "{'orderID':5}": (None, None, False, False, "not_json"),
    "": (None, None, False, False, "not_json"),
    None: (None, None, False, False, "not_json"),
}


def test_ticket_references(spark):
    ticket = spark.createDataFrame([(1, text) for text in TICKETS], "id bigint, ticket_info string")
    problems = {r.ticket_info: r.problem for r in invalid_ticket_info_rows(ticket).collect()}
    found = {
        r.ticket_info: (r.order_id, r.order_ref, r.has_decline_reason, r.info_valid, problems.get(r.ticket_info))
        for r in parsed_tickets(ticket, with_validity=True).collect()
    }
    assert found == TICKETS


@pytest.mark.parametrize(
    ("extra", "payer"),
    [
        ('{"payerInfo":{"userID":"u 1 "}}', "u 1 "),
        ('{"payerInfo":{"userID":3.50,"a":1,"a":2}}', "3.50"),
        ('{"payerInfo":"u1"}', None),
        ('{"payerInfo":{"userID":"u1"}} x', None),
        ('{"payerInfo":{"userID":"u1"}', None),
    ],
)
def test_payout_payers(spark, extra, payer):
    df = spark.createDataFrame([(extra,)], "extra string")
    assert df.select(json.payer_from_extra("extra")).first()[0] == payer
