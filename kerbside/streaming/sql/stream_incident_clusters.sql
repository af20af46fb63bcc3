SELECT * FROM ${incident_clusters}
