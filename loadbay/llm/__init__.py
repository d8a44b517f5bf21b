"""Text corpus preprocessing for language-model training. Nothing else in the library depends on it.

Each operator takes DataFrames and reads only its documented columns, so extra input columns never
cause name collisions. Null text is treated as empty, and empty input produces empty output. Each
operator documents how it handles null IDs, ties and duplicate rows.
"""
