"""Drill-downs and models that explain risk scores and help supervisors prioritize cases."""
