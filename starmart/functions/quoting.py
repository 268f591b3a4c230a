"""Quote identifiers and strings from a source database for use in SQL expressions."""


def identifier(name: str) -> str:
    """Quote a column or table name so that dots and spaces are treated as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
