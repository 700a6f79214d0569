"""Jobs that prepare text for training language models.

Each module holds one operator on a DataFrame of texts and the job that runs
it over the ``documents`` (or ``conversations``) table of a source folder.
"""
