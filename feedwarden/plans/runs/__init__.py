"""Run tracking for the admissions job: ledger, health metrics and recovery of interrupted runs."""
