"""Restartable batch jobs that read and write workspace tables."""
