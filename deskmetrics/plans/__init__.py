"""Whole jobs built from the operators: cleaning, reports, SQL reports and more."""
