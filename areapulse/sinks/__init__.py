"""Output sinks: stored tables, published workbooks, and CSV and XLSX exports."""
