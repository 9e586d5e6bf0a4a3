"""Column expressions. All use built-in Spark SQL functions and run in the JVM.

Expressions applied to many columns are written as SQL strings, which need one JVM call where
a chain of ``Column`` operators needs dozens.
"""
