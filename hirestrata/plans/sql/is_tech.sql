(capability_domain IN ('engineering', 'data_ai', 'cloud_infra', 'security', 'networking'))
