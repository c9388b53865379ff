"""Publishing to warehouse tables: loads, marts, reports and the audit trail."""
