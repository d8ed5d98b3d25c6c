"""Ready-made queries. Each is a function ``(spark, root) -> DataFrame`` with the underlying
function of DataFrames available as ``.transform``; SQL statements named ``*_SQL`` beside
them state the same answer in plain SQL over the input tables and serve as test oracles."""
