"""Data quality: configurable rules, their underlying checks, reports, profiles and audits."""
