"""Inputs: text files as numbered lines, Kafka topics, repeatable synthetic clicks."""
