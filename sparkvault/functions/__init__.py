"""Column expressions shared by loaders, reports and layouts."""

from sparkvault.functions.audit import with_audit
from sparkvault.functions.calendar import calendar_tier, calendar_tier_level
from sparkvault.functions.keys import NULL_KEY, hash_key, link_key

__all__ = ["NULL_KEY", "calendar_tier", "calendar_tier_level", "hash_key", "link_key", "with_audit"]
