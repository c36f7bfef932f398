"""Models over the stored table: conversion propensity, spend forecast, campaign groups."""
