"""DataFrame-to-DataFrame operators of the clustering job and its checks."""
