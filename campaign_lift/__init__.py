"""Measure the effect of a marketing campaign on customer purchases with Spark."""

from campaign_lift.periods import Periods, Span

__all__ = ["Periods", "Span"]
