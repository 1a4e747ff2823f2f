"""The forms status report and derived views for support staff."""
