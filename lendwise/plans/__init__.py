"""The loan jobs: cleaning and transform stages, the analysis table, reports and views."""
