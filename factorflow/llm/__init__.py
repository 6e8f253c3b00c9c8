"""Operators that turn a raw text corpus into training data.

Each module holds one operator over a documents table; `queries` applies each
to a whole landed table. Inside a task, text is handled in Arrow batches; Spark
partitions, shuffles, joins and aggregates everything else.
"""
