"""Jobs that prepare text corpora for language-model training.

Every operator takes a DataFrame with an id column and a text column and
selects only those, so further columns, whatever their names, do no harm.
"""
