"""Operators that prepare text for training language models: formatting, labelling, filtering,
de-duplication, mixing and token output.

Workers import this package for the operators that run Python, so ship it with the job
(``--py-files`` or an installed wheel)."""
