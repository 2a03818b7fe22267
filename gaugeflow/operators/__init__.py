"""DataFrame -> DataFrame transforms shared by the batch jobs and the streams."""
