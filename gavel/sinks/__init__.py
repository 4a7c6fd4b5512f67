"""Sinks: the outbox, the audit trail, run statistics and run state."""

from gavel.sinks.store import ReminderStore, audit_records, messages_of

__all__ = ["ReminderStore", "audit_records", "messages_of"]
