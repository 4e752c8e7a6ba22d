"""Layer builds: bronze to silver, silver to gold, and whole refreshes."""
