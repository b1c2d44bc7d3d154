"""Composed jobs: the reconciliation plan and the jobs built on it."""

from payrecon.plans.reconciliation import Reconciliation

__all__ = ["Reconciliation"]
