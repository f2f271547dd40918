{{performance_report}}
