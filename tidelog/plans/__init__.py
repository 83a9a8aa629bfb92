"""Ready-made batch jobs over keyed logs; each takes a session and a data folder."""
