"""Builders for scalar Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL expression, so calls can be nested and used in
`selectExpr`, `where`, `expr` and `spark.sql`. Each expression is sent to the JVM in a single call, which keeps plans
with hundreds of columns fast to build. All expressions are independent of the session time zone.
"""
