"""Output sinks and the logic for updating them safely."""
