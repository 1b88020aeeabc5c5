"""Parameters of the reports, with the values the sales team runs them with as defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The reports are pinned to this run time unless a caller passes another one.
DEFAULT_AS_OF = dt.datetime(2021, 3, 31, 12, 0, 0)

# Call outcomes that mean the rep spoke with the applicant.
CONTACTED_DISPOSITIONS = (
    "Planned Action",
    "Priority Follow-Up",
    "Standard Follow-Up",
    "Deprioritized Follow-Up",
    "Do Not Call",
)

# Call outcomes that mean no conversation took place. Spellings are the dialer's own and are
# matched exactly: both cases of "Follow-up", and the double spaces after "No".
NO_CONTACT_DISPOSITIONS = (
    "No Conversation Follow-up",
    "No Conversation Follow-Up",
    "No Answer",
    "No  Answer",
    "No  Answer - Left VM",
    "Abandon",
    "Sent To Voicemail",
    "Voicemail",
    "Busy",
    "Requested Callback",
    "No Disposition",
)

# Lead experiment tags whose leads are worked from the shared dialing pool.
POOL_TAGS = ("pool_dial_pilot_2020q4", "standard_pool")


@dataclass(frozen=True)
class ActivityConfig:
    """Settings of the rep activity and quota operators."""

    rollout: dt.datetime = dt.datetime(2021, 1, 18)
    # (first month, monthly contact quota) in ascending order; a quota holds until the next entry.
    quota_schedule: tuple[tuple[dt.date, int], ...] = (
        (dt.date(2021, 1, 1), 300),
        (dt.date(2021, 2, 1), 600),
    )
    recency_edges: tuple[int, ...] = (2, 7, 15, 30)
    recency_overflow: int = 31
    contacted: tuple[str, ...] = CONTACTED_DISPOSITIONS
    no_contact: tuple[str, ...] = NO_CONTACT_DISPOSITIONS
    pool_tags: tuple[str, ...] = POOL_TAGS
    early_assignment_days: int = 10
    pooled_split_days: int = 10
    # Talk time above which a call counts as "over seven seconds"; slightly below 7/60.
    min_call_minutes: float = 0.116666
    strict: bool = False


@dataclass(frozen=True)
class FunnelConfig:
    """Settings of the launch funnel operators."""

    arm: str = "Treatment"
    # Markets of the cohort; None means the markets whose launch_phase is `launch_phase`.
    markets: tuple[str, ...] | None = None
    launch_phase: str = "prelaunch"
    weeks: int = 10
    hold_days: int = 21
    cap_days: int = 45
