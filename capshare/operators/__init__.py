"""Generic DataFrame operators. They take column names as arguments and assume no table schema."""
