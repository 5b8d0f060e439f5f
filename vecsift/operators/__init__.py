"""DataFrame-in, DataFrame-out building blocks of the corpus, vector, index and search jobs."""
