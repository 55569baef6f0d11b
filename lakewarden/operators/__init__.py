"""Relational building blocks: dedupe, upsert, table writes, layout, counts."""
