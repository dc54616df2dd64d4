"""Test helpers for building small inputs, reading files with unoptimised reference readers, and comparing results."""
