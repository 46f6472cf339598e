"""Quoting and escaping of Spark SQL identifiers and string literals."""


def identifier(name: str) -> str:
    """Quote a single identifier part so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build an escaped string literal that evaluates to exactly ``text``."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    # Spark substitutes ${name} before it parses a statement, even inside quotes.
    return "'" + escaped.replace("${", "\\u0024{") + "'"
