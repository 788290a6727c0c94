"""Definitions of the available streaming jobs."""

from datetime import datetime

from stayline.functions.times import Period
from stayline.rooms.bookings import CREATE_BOOKINGS
from stayline.rooms.changes import APPLY_BOOKING_CHANGES
from stayline.rooms.replay import REPLAY_ROOM_LOGS
from stayline.schema import (
    ROOM_AUDIT,
    ROOM_CHANGES,
    ROOM_LOGS,
    ROOM_REQUESTS,
    SERVICE_ITEM_CHANGES,
    SERVICE_ITEMS,
    SERVICE_LOGS,
    SERVICE_REQUESTS,
)
from stayline.services.billing import BILL_SERVICE_LOGS
from stayline.services.bookings import ADMIT_SERVICE_BOOKINGS
from stayline.services.items import APPLY_ITEM_CHANGES
from stayline.services.members import CHANGE_MEMBER_STATUS, UPSERT_MEMBERS
from stayline.services.replay import REPLAY_SERVICE_LOG
from stayline.streaming.feed import StreamJob, build_request_job
from stayline.streaming.no_shows import NoShows
from stayline.streaming.sessions import MemberSessions
from stayline.streaming.totals import (
    POST_PAYMENTS,
    add_audit_to_outlook,
    add_items_to_member_spend,
)
from stayline.streaming.unpaid import UnpaidCheckInMonitor

ROOM_BOOKING_CALLS = build_request_job("room_bookings", ROOM_REQUESTS, CREATE_BOOKINGS)
DAILY_PAYMENTS = build_request_job("daily_payments", ROOM_REQUESTS, POST_PAYMENTS)
BOOKING_AUDIT = build_request_job("booking_audit", ROOM_CHANGES, APPLY_BOOKING_CHANGES)
ROOM_LOG_FEED = build_request_job("room_logs", ROOM_LOGS, REPLAY_ROOM_LOGS)
BOOKING_ADMISSION = build_request_job(
    "booking_admission", SERVICE_REQUESTS, ADMIT_SERVICE_BOOKINGS
)
MEMBER_UPSERTS = build_request_job("member_upserts", SERVICE_REQUESTS, UPSERT_MEMBERS)
MEMBER_DEACTIVATION = build_request_job(
    "member_deactivation", SERVICE_REQUESTS, CHANGE_MEMBER_STATUS
)
SERVICE_LOG = build_request_job("service_log", SERVICE_REQUESTS, REPLAY_SERVICE_LOG)
ITEM_CHANGES = build_request_job(
    "item_changes", SERVICE_ITEM_CHANGES, APPLY_ITEM_CHANGES
)
SERVICE_BILLING = build_request_job("service_billing", SERVICE_LOGS, BILL_SERVICE_LOGS)
MEMBER_VALUE = StreamJob("member_value", SERVICE_ITEMS, add_items_to_member_spend)


def room_outlook(as_of: datetime | None = None, days: int = 30) -> StreamJob:
    """Build the room outlook job. Its window starts at ``as_of``, or by default on each batch's processing date."""
    return StreamJob(
        "room_outlook",
        ROOM_AUDIT,
        lambda store, audit_df, _: add_audit_to_outlook(
            store, audit_df, Period.next_days(as_of or datetime.now(), days)
        ),
    )


def unpaid_alerts(monitor: UnpaidCheckInMonitor = UnpaidCheckInMonitor()) -> StreamJob:
    return StreamJob("unpaid_alerts", ROOM_LOGS, monitor.step, finish=monitor.finish)


def no_show_alerts(monitor: NoShows) -> StreamJob:
    return StreamJob(
        "no_show_alerts", ROOM_CHANGES, monitor.step, APPLY_BOOKING_CHANGES.counters
    )


def member_sessions(monitor: MemberSessions = MemberSessions()) -> StreamJob:
    return StreamJob(
        "member_sessions", SERVICE_REQUESTS, monitor.step, finish=monitor.finish
    )
