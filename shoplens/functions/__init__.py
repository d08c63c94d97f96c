"""Reusable ``Column`` expressions; all but keyword normalisation run in the JVM."""
