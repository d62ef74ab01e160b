"""Operators that prepare training data for language models. The rest of the library does not depend on them.

`jobs` applies each operator to a directory of tables; run the jobs with ``python -m reelyard.llm``.
"""
