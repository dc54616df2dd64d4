"""Source-agnostic DataFrame operators that process many series at once."""
