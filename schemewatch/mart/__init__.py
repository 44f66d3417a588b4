"""The star schema that supervisors query, and the ratings built on stored results."""
