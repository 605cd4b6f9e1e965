"""Storage for job outputs: tables, models, profiles and training sets in shared folders."""
