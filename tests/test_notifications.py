"""Notification and attachment reports on rows built here."""

from __future__ import annotations

import datetime as dt

from tambon.plans.notifications import notification_funnel, render_templates, storage_by_type, unread_notifications

T0 = dt.datetime(2026, 4, 1, 9, 0)
NOTIF = ("notification_id string, tenant_id string, complaint_id string, user_id string, channel string, "
         "notification_type string, template_code string, data string, is_read boolean, send_status string, "
         "sent_at timestamp_ntz, read_at timestamp_ntz, created_at timestamp_ntz")


def _n(i, user, read, sent=True, minutes=10, data=None, ch="LINE"):
    at = T0 + dt.timedelta(minutes=i)
    return (f"n{i}", "t1", f"c{i}", user, ch, "STATUS", "ST", data, read, "SENT" if sent else "FAILED",
            at if sent else None, at + dt.timedelta(minutes=minutes) if read else None, at)


def test_funnel_and_inbox(spark):
    rows = [_n(1, "u1", True), _n(2, "u1", False), _n(3, "u1", False), _n(4, "u2", True, minutes=30),
            _n(5, "u2", False, sent=False), _n(5, "u2", False, sent=False)]  # a repeated row
    df = spark.createDataFrame(rows, NOTIF)
    f = notification_funnel(df).collect()[0]
    assert (f.created, f.sent, f.read, f.read_rate, f.mean_minutes_to_read) == (5, 4, 2, 0.5, 20.0)
    inbox = [(r.user_id, r.pos, r.notification_id) for r in unread_notifications(df, 1).collect()]
    assert sorted(inbox) == [("u1", 1, "n3"), ("u2", 1, "n5")]


def test_render_templates(spark):
    # made-up template text and data for the test
    rows = [_n(1, "u1", False, data='{"no": "A-17", "status": "ปิดแล้ว", "n": 3}'),
            _n(2, "u1", False, data=None)]
    df = spark.createDataFrame(rows, NOTIF)
    tpl = spark.createDataFrame([("t1", "ST", "LINE", "Case {no} is now {status} ({n}); {missing}")],
                                "tenant_id string, template_code string, channel string, body string")
    got = {r.notification_id: r.message for r in render_templates(df, tpl).collect()}
    assert got == {"n1": "Case A-17 is now ปิดแล้ว (3); {missing}", "n2": "Case {no} is now {status} ({n}); {missing}"}


def test_values_are_not_filled_again(spark):
    """Made-up data whose values look like placeholders, and stray braces."""
    df = spark.createDataFrame([_n(1, "u1", False, data='{"a": "{b}", "b": "{a}$1", "c d": null}')], NOTIF)
    tpl = spark.createDataFrame([("t1", "ST", "LINE", "{a}{b}|{c d}|{ x {a} } {{b}} {}")], "tenant_id string, template_code string, channel string, body string")
    assert render_templates(df, tpl).collect()[0].message == "{b}{a}$1|null|{ x {b} } {{a}$1} {}"


def test_storage_by_type(spark):
    rows = [(f"f{i}", f"c{i}", "t1", "jpg" if i % 3 else "pdf", None, size, f"u{i % 2}", T0)
            for i, size in enumerate([100, 200, 300, 400, 500, 600])]
    df = spark.createDataFrame(rows, "file_id string, complaint_id string, tenant_id string, file_type string, "
                                     "mime_type string, file_size long, uploaded_by string, created_at timestamp_ntz")
    got = {r.file_type: (r.files, r.bytes, [(o.uploaded_by, o.bytes) for o in r.largest_owners])
           for r in storage_by_type(df, 1).collect()}
    # u0 and u1 both uploaded 800 bytes of jpg: the tie goes to the smaller id
    assert got == {"pdf": (2, 500, [("u1", 400)]), "jpg": (4, 1600, [("u0", 800)])}
