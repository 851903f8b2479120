"""Analysis of weather and risk rules against observed outages."""
