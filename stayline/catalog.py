"""Registry of the systems, checks, commands, reports and streaming jobs available from the CLI."""

from datetime import datetime

from stayline.combined import breaches, closing, ledger, misspellings, value
from stayline.dumps import checks
from stayline.models import cancellations, demand, members, recommendations, survival
from stayline.plans.requests import ROOM_SYSTEM, SERVICE_SYSTEM
from stayline.rooms import (
    availability,
    best_revenue,
    finance,
    history,
    lead_times,
    reassign,
)
from stayline.rooms import reports as room_reports
from stayline.rooms import views as room_views
from stayline.rooms.bookings import CREATE_BOOKINGS
from stayline.rooms.changes import APPLY_BOOKING_CHANGES, RECORD_BOOKING_CHANGES
from stayline.rooms.payments import ADD_PAYMENTS
from stayline.rooms.replay import REPLAY_ROOM_LOGS
from stayline.schema import (
    ROOM_CHANGES,
    ROOM_REQUESTS,
    SERVICE_ITEM_CHANGES,
    SERVICE_REQUESTS,
)
from stayline.services import load, loyalty, sales
from stayline.services import reports as service_reports
from stayline.services import views as service_views
from stayline.services.billing import BILL_SERVICE_LOGS
from stayline.services.bookings import ADMIT_SERVICE_BOOKINGS, member_conflicts
from stayline.services.cancellations import CANCEL_BOOKINGS
from stayline.services.items import APPLY_ITEM_CHANGES
from stayline.services.members import CHANGE_MEMBER_STATUS, UPSERT_MEMBERS
from stayline.services.replay import REPLAY_SERVICE_LOG
from stayline.streaming import jobs
from stayline.streaming.feed import StreamJob
from stayline.streaming.no_shows import NoShows

SYSTEMS = {"rooms": ROOM_SYSTEM, "services": SERVICE_SYSTEM}

CHECKS = {
    "not_null": checks.check_not_null,
    "primary_key": checks.check_primary_key,
    "unique": checks.check_unique,
    "foreign_key": checks.check_foreign_key,
    "enum": checks.check_enum,
    "range": checks.check_range,
    "width": checks.check_width,
}

# Command name -> (command, input logs).
COMMANDS = {
    "create_bookings": (CREATE_BOOKINGS, [ROOM_REQUESTS]),
    "add_payments": (ADD_PAYMENTS, [ROOM_REQUESTS]),
    "apply_booking_changes": (APPLY_BOOKING_CHANGES, [ROOM_CHANGES]),
    "record_booking_changes": (RECORD_BOOKING_CHANGES, [ROOM_CHANGES]),
    "replay_room_logs": (REPLAY_ROOM_LOGS, [ROOM_REQUESTS, ROOM_CHANGES]),
    "admit_service_bookings": (ADMIT_SERVICE_BOOKINGS, [SERVICE_REQUESTS]),
    "cancel_bookings": (CANCEL_BOOKINGS, [SERVICE_REQUESTS]),
    "upsert_members": (UPSERT_MEMBERS, [SERVICE_REQUESTS]),
    "change_member_status": (CHANGE_MEMBER_STATUS, [SERVICE_REQUESTS]),
    "replay_service_log": (REPLAY_SERVICE_LOG, [SERVICE_REQUESTS]),
    "apply_item_changes": (APPLY_ITEM_CHANGES, [SERVICE_ITEM_CHANGES]),
    "bill_service_logs": (BILL_SERVICE_LOGS, [SERVICE_REQUESTS, SERVICE_ITEM_CHANGES]),
}

# Reports that also take booking requests, mapped to the log they come from.
REQUEST_REPORTS = {
    availability.room_conflicts: ROOM_REQUESTS,
    availability.room_alternatives: ROOM_REQUESTS,
    availability.turned_away_demand: ROOM_REQUESTS,
    best_revenue.best_revenue_admission: ROOM_REQUESTS,
    member_conflicts: SERVICE_REQUESTS,
}

# Report functions by name. Each takes the tables, followed by any options.
REPORTS = {
    report.__name__: report
    for report in (
        *REQUEST_REPORTS,
        room_views.member_ltv,
        room_views.top_members,
        room_views.room_type_outlook,
        room_views.room_type_occupancy,
        room_views.room_booked_nights,
        room_views.period_occupancy,
        room_reports.member_statement,
        room_reports.member_statement_totals,
        room_reports.member_statement_lines,
        room_reports.occupancy_report_lines,
        availability.double_booked_rooms,
        availability.room_free_gaps,
        reassign.reassign_double_bookings,
        finance.daily_room_performance,
        finance.booking_balances,
        finance.duplicate_payments,
        finance.payment_method_totals,
        history.booking_history,
        history.bookings_as_of,
        history.booking_pace,
        history.audit_reconciliation,
        lead_times.approx_lead_time_quantiles,
        service_views.booking_overview,
        service_views.member_value,
        service_views.segment_monthly_revenue,
        service_views.upcoming_daily_load,
        service_reports.member_activity_summary,
        service_reports.member_activity_bookings,
        service_reports.member_activity_items,
        service_reports.member_activity_lines,
        service_reports.monthly_revenue,
        service_reports.monthly_top_members,
        service_reports.monthly_revenue_lines,
        sales.service_revenue,
        sales.service_bundles,
        sales.approx_booking_value_quantiles,
        loyalty.segment_milestones,
        loyalty.member_cohort_retention,
        loyalty.member_identity_groups,
        load.peak_service_load,
        load.approx_active_members,
        value.combined_member_value,
        breaches.stored_rule_breaches,
        closing.unclosed_bookings,
        ledger.booking_ledger,
        misspellings.misspelt_member_emails,
        cancellations.cancellation_risk,
        demand.service_demand_forecast,
        recommendations.service_recommendations,
        members.member_behaviour_clusters,
        members.member_spend_forecast,
        survival.time_to_cancellation,
        survival.expected_arrivals,
    )
}
# Reports where each output row depends on at most one booking, so they can run per bucket on a bucketed copy.
PER_BOOKING_REPORTS = {
    ledger.booking_ledger,
    room_reports.member_statement,
    finance.booking_balances,
    service_views.booking_overview,
}
# Reports that read no rows dated outside their period, so partition pruning is safe on a monthly copy.
PERIOD_REPORTS = {
    service_reports.member_activity_summary,
    service_reports.member_activity_bookings,
    service_reports.member_activity_items,
    service_reports.member_activity_lines,
}


def get_stream_jobs(as_of: datetime | None = None) -> dict[str, StreamJob]:
    stream_jobs = (
        jobs.ROOM_BOOKING_CALLS,
        jobs.DAILY_PAYMENTS,
        jobs.BOOKING_AUDIT,
        jobs.ROOM_LOG_FEED,
        jobs.room_outlook(as_of),
        jobs.unpaid_alerts(),
        jobs.no_show_alerts(NoShows(since=as_of or datetime.now())),
        jobs.BOOKING_ADMISSION,
        jobs.MEMBER_UPSERTS,
        jobs.MEMBER_DEACTIVATION,
        jobs.SERVICE_LOG,
        jobs.ITEM_CHANGES,
        jobs.SERVICE_BILLING,
        jobs.MEMBER_VALUE,
        jobs.member_sessions(),
    )
    return {job.name: job for job in stream_jobs}
