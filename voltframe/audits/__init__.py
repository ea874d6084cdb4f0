"""Data quality checks on feeds and features, used to assess forecast reliability."""
