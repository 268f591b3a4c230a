"""The semantic model: tables, relationships, calendars, measures and the reports built on them.

Models are declarative. Each query compiles to ordinary joins and aggregations for Spark to
optimize. Columns are referenced as "table.column" throughout.
"""
