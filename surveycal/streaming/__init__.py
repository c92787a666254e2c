"""Structured Streaming intake of respondent uploads."""

from surveycal.streaming.intake import RespondentIntake, run_intake, start_intake

__all__ = ["RespondentIntake", "run_intake", "start_intake"]
