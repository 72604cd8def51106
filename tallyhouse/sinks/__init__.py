"""Writers: declared tables, day partitions, clustering, stages and publishing."""
