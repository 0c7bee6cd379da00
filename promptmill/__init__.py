"""Prompt-log analytics on Apache Spark."""

from promptmill.plans.dashboard import build_dashboard
from promptmill.plans.export import export_dashboard
from promptmill.rules import Rules

__all__ = ["Rules", "build_dashboard", "export_dashboard"]
