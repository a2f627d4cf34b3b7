"""Spark jobs that publish to, consume from and report on partitioned, offset-addressed record logs."""
