"""Sentiment analysis of crawled articles and community posts about car models."""
