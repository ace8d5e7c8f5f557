from lotflow.cli import main

main()
