"""Business constants and default parameters shared by the operators."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Payment providers whose money counts as revenue (manual entries, internal
# balance moves and a few providers are excluded), as stored in payment_method.
REAL_METHODS = (
    "telegram_stars", "tribute", "yookassa", "cryptobot", "heleket", "mulenpay",
    "pal24", "wata", "platega", "cloudpayments", "freekassa", "kassa_ai",
    "riopay", "severpay",
)

# Ledger types.
DEPOSIT = "deposit"
SUBPAY = "subscription_payment"
WITHDRAWAL = "withdrawal"
GIFT = "gift_payment"

# Subscription statuses that grant access.
LIVE_STATUSES = ("active", "trial")

# Referral programme defaults: commission percent, first top-up threshold and bonuses.
DEFAULT_COMMISSION_PERCENT = 25
FIRST_TOPUP_MIN_KOPEKS = 10_000
FIRST_TOPUP_BONUS_REFERRER_KOPEKS = 10_000
FIRST_TOPUP_BONUS_INVITEE_KOPEKS = 10_000

# Referral traversal depth limit.
MAX_REFERRAL_DEPTH = 50

# Provider callback status words (after trim and lower-casing).
PAID_STATUS_WORDS = ("completed", "confirmed", "paid", "paid_over", "succeeded", "success")
CANCELLED_STATUS_WORDS = (
    "cancel", "canceled", "cancelled", "declined", "error", "expired", "fail",
    "failed", "amount_mismatch",
)

# Disposable-mail domains flagged at sign-up screening.
DISPOSABLE_DOMAINS = ("throwaway.test", "minute-mail.test", "trashbox.invalid")

GIB = 1 << 30


def ts(text: str) -> dt.datetime:
    """A UTC timestamp literal from ISO text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# The reproducible "now" of the bundled reports: the end of the data.
DEFAULT_AS_OF = ts("2026-07-01 00:00:00")
