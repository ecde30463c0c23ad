"""Readers and writers. All locations are Hadoop URIs, so local directories, HDFS and object stores are supported."""
